-- A rewrite keeps the archive's rows exactly.
SELECT * FROM fix_archive
