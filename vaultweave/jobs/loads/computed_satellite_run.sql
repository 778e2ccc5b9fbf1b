with ruled as (
    select distinct md5(c_custkey::text) as hk_customer, extract_date + time '06:00' as last_updated,
        case when c_acctbal is null then 'unknown' when c_acctbal < 0 then 'overdrawn' else 'in credit' end as standing
    from customer_extract
)
select hk_customer, md5(upper(standing)) as hd_standing_s, last_updated, 'standing_rule' as dv_source, standing
from ruled
qualify standing is distinct from lag(standing) over (partition by hk_customer order by last_updated)
