-- The landed calls with a wait that is not negative and a positive talk time.
SELECT * FROM call_center_raw WHERE tiempo_espera_seg >= 0 AND tiempo_atencion_seg > 0
