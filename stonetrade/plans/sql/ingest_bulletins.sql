WITH grids AS (
    SELECT bulletin_id, page, mes, generate_subscripts(grids, 1) AS grid_no, unnest(grids) AS grid
    FROM bulletin_pages WHERE http_status < 400
), lines AS (
    SELECT bulletin_id, page, mes, grid_no, generate_subscripts(grid, 1) AS row_no, unnest(grid) AS cells FROM grids
)
SELECT
    bulletin_id, page, grid_no::INTEGER AS grid_no, row_no::INTEGER AS row_no, mes,
    cells[1] AS produto, cells[2] AS fob_usd, cells[3] AS volume_m2, cells[4] AS preco_m2_usd, 'bulletins' AS source
FROM lines
WHERE row_no > 1 AND len(cells) >= 4
