with mention as (
    select c_custkey, modified_at as last_updated, 'crm' as dv_source from customer_extract
    union all select c_custkey, modified_at, 'contacts' from contact_extract
    union all select c_custkey, modified_at, 'billing' from subscription_extract
    union all select c_custkey, changed_at, 'orders' from order_feed
)
select md5(c_custkey::text) as hk_customer, *
from mention
where c_custkey is not null and unhex(md5(c_custkey::text)) not in (select hk_customer from customer_h)
qualify row_number() over (partition by c_custkey order by last_updated, dv_source) = 1
