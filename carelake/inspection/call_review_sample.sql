-- The 100 clean calls that come first by a seeded digest of their id.
-- uses: clean_calls
SELECT row_number() OVER (ORDER BY md5('42:' || id_atencion))::INTEGER AS sample_position, *
FROM clean_calls
QUALIFY sample_position <= 100
