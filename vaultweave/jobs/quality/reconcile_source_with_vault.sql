with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
source as (
    select distinct unhex(md5(c_custkey::text)) as hk_customer, c_custkey, [
        c_acctbal::text,
        nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''),
        nullif(upper(replace(trim(c_segment), 'ß', 'SS')), '')
    ] as state
    from customer_extract
    where extract_date = (select max(extract_date) from customer_extract)
),
stored as (
    select hk_customer, [
        c_acctbal::text,
        nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''),
        nullif(upper(replace(trim(c_segment), 'ß', 'SS')), '')
    ] as state
    from customer_s
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
)
select lower(hex(hk_customer)) as hk_customer, coalesce(source.c_custkey, hub.c_custkey) as c_custkey,
    case
        when hub.hk_customer is null then 'source_only'
        when source.hk_customer is null then 'vault_only'
        when stored.hk_customer is null then 'no_attributes'
        when source.state is distinct from stored.state then 'differs'
        else 'equal'
    end as status
from source full join current_customer as hub using (hk_customer) left join stored using (hk_customer)
where hub.hk_customer is distinct from unhex(repeat('0', 32))
