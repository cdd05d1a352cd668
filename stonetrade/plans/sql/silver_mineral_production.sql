SELECT
    ano::INTEGER AS year, substancia AS substance, sum(producao_ton)::DOUBLE AS production_tonnes,
    sum(valor_brl)::DOUBLE AS value_brl, avg(preco_medio_ton) AS mean_price_per_tonne
FROM bronze_production
GROUP BY ALL
