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
    select distinct *,
        md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)) as hk_subscription,
        coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer,
        coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product
    from subscription_extract
),
versions as (
    select hk_subscription, extract_date + time '06:00' as last_updated
    from staged
    qualify [seats, monthly_fee] is distinct from
        lag([seats, monthly_fee]) over (partition by hk_subscription order by extract_date)
)
select hk_subscription, hk_customer, c_custkey, hk_product, seats, monthly_fee,
    max(last_updated) as last_updated, 'billing' as dv_source
from staged join versions using (hk_subscription)
where extract_date = (select max(extract_date) from subscription_extract)
    and hk_product in (select hk_product from product)
    and (c_custkey is null or c_custkey in (
        select c_custkey from customer_extract where extract_date = (select max(extract_date) from customer_extract)
    ))
group by all
