select md5(c_custkey::text) as hk_customer, c_custkey, modified_at as last_updated, 'crm' as dv_source, extract_date
from customer_extract
where unhex(md5(c_custkey::text)) not in (select hk_customer from customer_h)
qualify row_number() over (partition by c_custkey order by extract_date) = 1
