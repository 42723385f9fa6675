-- The star's tables after a build that stopped between the dimensions and the facts.
-- uses: build_star_schema
SELECT table_name, n_rows, if(starts_with(table_name, 'dim_'), 1, 2) AS written_in_run
FROM build_star_schema
