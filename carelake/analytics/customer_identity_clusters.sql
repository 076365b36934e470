-- Each account's person: all accounts that shared identifiers connect it to.
-- uses: clean_customers, valid_complaints
WITH RECURSIVE identifiers AS (
    SELECT id_cliente, unnest([
        'dni' || nullif(nullif(trim(dni, ' '), ''), '00000000'),
        'phone' || nullif(nullif(trim(telefono, ' '), ''), '900000000'),
        'email' || nullif(nullif(lower(trim(email, ' ')), ''), 'sincorreo@correo.example')
    ]) AS identifier
    FROM clean_customers
),
links AS (
    SELECT DISTINCT one.id_cliente AS here, other.id_cliente AS there
    FROM identifiers AS one
    JOIN identifiers AS other USING (identifier)
),
reachable AS (
    SELECT id_cliente, id_cliente AS account FROM clean_customers
    UNION
    SELECT id_cliente, there FROM reachable JOIN links ON here = account
),
complained AS (SELECT id_cliente AS account, count(*) AS n FROM valid_complaints GROUP BY ALL)
SELECT
    id_cliente,
    min(account) AS person_id,
    count(*) AS accounts,
    coalesce(sum(n), 0)::BIGINT AS person_complaints
FROM reachable
LEFT JOIN complained USING (account)
GROUP BY id_cliente
