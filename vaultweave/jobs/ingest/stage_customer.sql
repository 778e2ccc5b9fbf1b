select *, 'crm' as dv_source, timestamp '2025-03-05 06:00' as last_updated, md5(c_custkey::text) as hk_customer
from customer_extract
union all by name
select 'System' as dv_source, timestamp '1900-01-01' as last_updated, repeat('0', 32) as hk_customer
