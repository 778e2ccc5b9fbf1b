with present as (
    select c_custkey from customer_extract where extract_date = (select max(extract_date) from customer_extract)
)
select md5(concat(c_custkey, '-', c_parentkey)) as hk_customer_parent,
    md5(c_custkey::text) as child_hk_customer, c_custkey as child_c_custkey,
    coalesce(md5(c_parentkey::text), repeat('0', 32)) as parent_hk_customer, c_parentkey as parent_c_custkey,
    min(extract_date) + time '06:00' as last_updated, 'crm' as dv_source
from customer_extract
where c_parentkey is null or c_parentkey in (select c_custkey from present)
group by c_custkey, c_parentkey
having max(extract_date) = (select max(extract_date) from customer_extract)
