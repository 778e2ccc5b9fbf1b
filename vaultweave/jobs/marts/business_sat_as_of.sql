with customer_state as (
    select * from customer_es
    where last_updated <= timestamp '2024-10-01'
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
attributes as (
    select * from customer_s
    where last_updated <= timestamp '2024-10-01'
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
)
select lower(hex(hk_customer)) as hk_customer, c_custkey, c_name, c_segment, c_acctbal,
    attributes.last_updated, attributes.dv_source
from customer_h join customer_state using (hk_customer) join attributes using (hk_customer)
where customer_h.last_updated <= timestamp '2024-10-01'
    and not is_deleted and customer_h.hk_customer <> unhex(repeat('0', 32))
