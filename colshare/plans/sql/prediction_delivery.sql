SELECT 'party_b' AS receiver, count(*) AS row_count FROM scored_rows
