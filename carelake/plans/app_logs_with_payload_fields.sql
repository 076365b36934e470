-- The clean app events with the members of their payload that have the expected JSON type.
-- uses: clean_app_logs
WITH parsed AS (
    SELECT
        * EXCLUDE (detalle_json),
        if(json_valid(detalle_json), detalle_json, '{}')::JSON AS payload,
        payload -> '$.tipo_falla' AS fault,
        payload -> '$."intensidad_señal"' AS signal,
        payload -> '$.saldo_disponible_pen' AS balance,
        payload -> '$.monto_pagado_pen' AS paid
    FROM clean_app_logs
)
SELECT
    * EXCLUDE (payload, fault, signal, balance, paid),
    if(json_type(fault) = 'VARCHAR', fault ->> '$', NULL) AS fault_type,
    if(json_type(signal) IN ('BIGINT', 'UBIGINT'), signal, NULL)::BIGINT AS signal_dbm,
    if(json_type(balance) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), balance, NULL)::DOUBLE AS balance_pen,
    if(json_type(paid) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), paid, NULL)::DOUBLE AS paid_pen
FROM parsed
