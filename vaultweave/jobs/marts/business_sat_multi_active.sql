with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
contact as (
    select * from contact_ms
    qualify row_number() over (partition by hk_customer, contact_no order by last_updated desc) = 1
)
select lower(hex(hk_customer)) as hk_customer, c_custkey, contact_no, contact_type, contact_value, is_verified,
    contact.last_updated, contact.dv_source
from current_customer join contact using (hk_customer)
where not is_deleted and contact.hk_customer <> unhex(repeat('0', 32))
