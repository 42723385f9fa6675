-- The one label that is shown for each code.
-- uses: code_pairs
SELECT dimension, id, max(label) AS label FROM code_pairs WHERE id IS NOT NULL GROUP BY ALL
