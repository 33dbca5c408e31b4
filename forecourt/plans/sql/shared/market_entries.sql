SELECT CASE WHEN regexp_full_match(reg_year, '[0-9]{1,9}') THEN reg_year::INTEGER END AS reg_year,
       CASE WHEN regexp_full_match(reg_month, '[0-9]{1,9}') THEN reg_month::INTEGER END AS reg_month,
       lower(make).replace('.', '').replace('rolls royce', 'rolls-royce').replace('mercedes benz', 'mercedes-benz')
           .replace('maredo holt', 'maredo-holt').replace('orlane veyce', 'orlane-veyce') AS make_clean,
       lower(string_split(model, '--')[1]) AS model_split,
       CASE WHEN contains(model, '--') THEN substr(model, strpos(model, '--') + 2) END AS engine_cap,
       CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS omv_clean
FROM (SELECT *, replace(replace(omv, 'S$', ''), ',', '') AS digits FROM market_values)
