with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
attributes as (
    select * from customer_s
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
)
select lower(hex(hk_customer)) as hk_customer, c_custkey, c_name, c_segment, c_acctbal,
    attributes.last_updated, attributes.dv_source
from current_customer join attributes using (hk_customer)
where attributes.hk_customer <> unhex(repeat('0', 32))
