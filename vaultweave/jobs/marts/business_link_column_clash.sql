with product as (
    select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        company_code, article_no
    from product_extract
    where extract_date = (select max(extract_date) from product_extract) and hk_product <> repeat('0', 32)
    qualify row_number() over (partition by hk_product order by company_code nulls first, article_no nulls first) = 1
    union all
    select repeat('0', 32), null, null
),
staged as (
    select *,
        md5(nullif(concat(company_code, '-', article_no, '-', plant_company, '-', plant_no), '---'))
            as hk_product_plant,
        coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        coalesce(md5(nullif(concat(plant_company, '-', plant_no), '-')), repeat('0', 32)) as hk_plant
    from product_extract
    where extract_date = (select max(extract_date) from product_extract)
),
plant as (
    select hk_plant, plant_no from staged
    where hk_plant <> repeat('0', 32)
    qualify row_number() over (partition by hk_plant order by plant_company nulls first, plant_no nulls first) = 1
),
link as (
    select hk_product_plant, hk_product, hk_plant, extract_date from staged
    where hk_product_plant is not null
    qualify row_number() over (
        partition by hk_product_plant
        order by company_code nulls first, article_no nulls first, plant_company nulls first, plant_no nulls first
    ) = 1
)
select hk_product_plant, hk_product, company_code, article_no, hk_plant, plant_no,
    extract_date::timestamp as last_updated, 'catalog' as dv_source
from link join product using (hk_product) left join plant using (hk_plant)
