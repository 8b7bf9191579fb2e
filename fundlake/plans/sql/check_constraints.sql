-- Not-null, primary-key and length violations of the stored dimension and facts.
SELECT 'dim_fund' AS table_name, 'not_null' AS rule, c AS column_name, CAST(n AS BIGINT) AS violations FROM (
    SELECT 'fund_sk' AS c, COUNT(*) FILTER (WHERE fund_sk IS NULL) AS n FROM fund_versions
    UNION ALL SELECT 'cnpj_fundo', COUNT(*) FILTER (WHERE cnpj_fundo IS NULL) FROM fund_versions
    UNION ALL SELECT 'denom_social', COUNT(*) FILTER (WHERE denom_social IS NULL) FROM fund_versions
    UNION ALL SELECT 'valid_from', COUNT(*) FILTER (WHERE valid_from IS NULL) FROM fund_versions
    UNION ALL SELECT 'is_current', COUNT(*) FILTER (WHERE is_current IS NULL) FROM fund_versions)
UNION ALL
SELECT 'dim_fund', 'max_length', c, CAST(n AS BIGINT) FROM (
    SELECT 'cnpj_fundo' AS c, COUNT(*) FILTER (WHERE length(cnpj_fundo) > 14) AS n FROM fund_versions
    UNION ALL SELECT 'denom_social', COUNT(*) FILTER (WHERE length(denom_social) > 255) FROM fund_versions
    UNION ALL SELECT 'classe', COUNT(*) FILTER (WHERE length(classe) > 100) FROM fund_versions
    UNION ALL SELECT 'tp_fundo', COUNT(*) FILTER (WHERE length(tp_fundo) > 50) FROM fund_versions
    UNION ALL SELECT 'publico_alvo', COUNT(*) FILTER (WHERE length(publico_alvo) > 100) FROM fund_versions
    UNION ALL SELECT 'admin', COUNT(*) FILTER (WHERE length(admin) > 255) FROM fund_versions
    UNION ALL SELECT 'gestor', COUNT(*) FILTER (WHERE length(gestor) > 255) FROM fund_versions
    UNION ALL SELECT 'sg_uf', COUNT(*) FILTER (WHERE length(sg_uf) > 2) FROM fund_versions
    UNION ALL SELECT 'municipio', COUNT(*) FILTER (WHERE length(municipio) > 150) FROM fund_versions)
UNION ALL
SELECT 'dim_fund', 'primary_key', 'fund_sk', CAST(COALESCE(SUM(n) FILTER (WHERE fund_sk IS NULL OR n > 1), 0) AS BIGINT)
FROM (SELECT fund_sk, COUNT(*) AS n FROM fund_versions GROUP BY fund_sk)
UNION ALL
SELECT 'fact_informe_diario', 'not_null', c, CAST(n AS BIGINT) FROM (
    SELECT 'informe_id' AS c, COUNT(*) FILTER (WHERE informe_id IS NULL) AS n FROM fund_daily
    UNION ALL SELECT 'cnpj_fundo', COUNT(*) FILTER (WHERE cnpj_fundo IS NULL) FROM fund_daily
    UNION ALL SELECT 'dt_comptc', COUNT(*) FILTER (WHERE dt_comptc IS NULL) FROM fund_daily)
UNION ALL
SELECT 'fact_informe_diario', 'max_length', 'cnpj_fundo', CAST(COUNT(*) FILTER (WHERE length(cnpj_fundo) > 14) AS BIGINT)
FROM fund_daily
UNION ALL
SELECT 'fact_informe_diario', 'primary_key', 'informe_id',
       CAST(COALESCE(SUM(n) FILTER (WHERE informe_id IS NULL OR n > 1), 0) AS BIGINT)
FROM (SELECT informe_id, COUNT(*) AS n FROM fund_daily GROUP BY informe_id)
