-- One copy of each fully repeated row.
SELECT DISTINCT * FROM subscribers
