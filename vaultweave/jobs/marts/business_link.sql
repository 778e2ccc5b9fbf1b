with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
subscription_state as (
    select * from subscription_es
    qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
),
live_subscription as (
    select * from subscription_l
    where hk_subscription in (select hk_subscription from subscription_state where not is_deleted)
        and hk_subscription <> unhex(repeat('0', 32))
),
product as (
    select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        company_code, article_no
    from product_extract
    where extract_date = (select max(extract_date) from product_extract) and hk_product <> repeat('0', 32)
    qualify row_number() over (partition by hk_product order by company_code nulls first, article_no nulls first) = 1
    union all
    select repeat('0', 32), null, null
)
select lower(hex(hk_subscription)) as hk_subscription, lower(hex(hk_customer)) as hk_customer, c_custkey,
    product.*, link.last_updated, link.dv_source
from live_subscription as link
join current_customer using (hk_customer)
join product on unhex(product.hk_product) = link.hk_product
