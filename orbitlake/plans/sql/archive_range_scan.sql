-- Archive rows whose instant lies in [2026-02-01 00:00, 2026-02-08 00:00) UTC.
SELECT * FROM fix_archive
WHERE datetime >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2026-02-08 00:00:00+00'
