with cleaned as (
    select * replace (
        upper(replace(trim(company_code), 'ß', 'SS')) as company_code,
        upper(replace(trim(article_no), 'ß', 'SS')) as article_no
    )
    from product_extract
)
select extract_date, p_name, p_price, plant_company, company_code, article_no,
    'catalog' as dv_source, extract_date::timestamp as last_updated,
    coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
    coalesce(md5(nullif(concat(plant_company, '-', plant_no), '-')), repeat('0', 32)) as plant_no
from cleaned
union all by name
select 'System' as dv_source, timestamp '1900-01-01' as last_updated, repeat('0', 32) as hk_product
