with horizon (side, ends) as (
    values ('old', timestamp '2025-01-01'), ('new', timestamp 'infinity')
),
customer_state as (
    select side, hk_customer, arg_max(is_deleted, last_updated) as is_deleted
    from customer_es join horizon on last_updated < ends
    group by all
),
attributes as (
    select * from customer_s join horizon on last_updated < ends
    qualify row_number() over (partition by side, hk_customer order by last_updated desc) = 1
),
state as (
    select attributes.*, c_custkey
    from attributes join customer_state using (side, hk_customer) join customer_h using (hk_customer)
    where not is_deleted and customer_h.last_updated < ends and hk_customer <> unhex(repeat('0', 32))
)
select lower(hex(hk_customer)) as hk_customer,
    case
        when count(*) over both_sides = 1 then if(side = 'new', 'insert', 'delete')
        when min(last_updated) over both_sides < last_updated then 'update'
        else 'keep'
    end as action,
    c_custkey, c_name, c_segment, c_acctbal, last_updated, dv_source
from state
window both_sides as (partition by state.hk_customer)
qualify ends = max(ends) over both_sides
