with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
product as (
    select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        company_code, article_no
    from product_extract
    where extract_date = (select max(extract_date) from product_extract) and hk_product <> repeat('0', 32)
    qualify row_number() over (partition by hk_product order by company_code nulls first, article_no nulls first) = 1
    union all
    select repeat('0', 32), null, null
),
staged as (
    select o_orderkey, changed_at, change_id,
        md5(concat(o_orderkey, '-', c_custkey, '-', company_code, '-', article_no)) as hk_order_link,
        coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer,
        coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product
    from order_feed
),
link as (
    select *, min(changed_at) over (partition by hk_order_link) as first_seen
    from staged
    qualify row_number() over (partition by o_orderkey order by changed_at desc, change_id desc) = 1
)
select hk_order_link, md5(o_orderkey::text) as hk_order, o_orderkey, link.hk_customer, c_custkey,
    product.*, first_seen as last_updated, 'orders' as dv_source
from link
join current_customer on current_customer.hk_customer = unhex(link.hk_customer)
join product on product.hk_product = link.hk_product
