-- Each landed complaint's first-contact flag as guessed and as computed.
SELECT id_reclamo, resuelto_primer_contacto, num_reescalamientos = 0 AS computed FROM reclamos_raw
