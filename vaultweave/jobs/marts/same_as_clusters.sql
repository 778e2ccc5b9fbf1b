with recursive contact as (
    select * from contact_ms
    where hk_customer <> unhex(repeat('0', 32))
    qualify row_number() over (partition by hk_customer, contact_no order by last_updated desc) = 1
),
holding as (
    select distinct hk_customer, contact_type, upper(replace(trim(contact_value), 'ß', 'SS')) as value
    from contact
    where not is_deleted and contact_type in ('email', 'phone') and value <> '' and value not like '%.INVALID'
),
reach as (
    select hk_customer as origin, hk_customer as member from contact
    union
    select origin, other.hk_customer
    from reach join holding on holding.hk_customer = member join holding as other using (contact_type, value)
)
select lower(hex(origin)) as hk_customer, min(lower(hex(member))) as master_hk_customer, count(*) as member_count
from reach
group by origin
