-- Distinct archive rows over all thirteen columns.
SELECT DISTINCT * FROM fix_archive
