-- Per plan, what follows each kind of contact within a week.
-- uses: customer_timeline, clean_customers
SELECT
    tipo_plan,
    this.kind AS from_kind,
    coalesce(later.kind, 'end') AS to_kind,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY tipo_plan, this.kind) AS probability,
    avg(later.gap_seconds) / 3600 AS avg_gap_hours
FROM customer_timeline AS this
LEFT JOIN clean_customers USING (id_cliente)
LEFT JOIN customer_timeline AS later
    ON later.id_cliente = this.id_cliente
    AND later.contact_no = this.contact_no + 1
    AND later.gap_seconds <= 168 * 3600
GROUP BY tipo_plan, this.kind, later.kind
