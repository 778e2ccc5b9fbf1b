with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
)
select lower(hex(hk_customer)) as hk_customer, coalesce(c_custkey::text, repeat('0', 32)) as nk_customer,
    ('0x' || right(md5(nk_customer), 16))::ubigint::decimal(20, 0) as sk_customer,
    c_custkey, last_updated, dv_source
from current_customer
