with product_key as (
    select company_code, article_no from product_extract
    union all select company_code, article_no from subscription_extract
    union all select company_code, article_no from order_feed
),
pair as (
    select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        company_code, article_no, count(*) as row_count
    from product_key
    group by all
)
select hk_product, company_code, article_no, count(*) over (partition by hk_product) as pair_count, row_count
from pair
qualify pair_count > 1
