select * replace (lower(hex(hk_customer)) as hk_customer, lower(hex(hd_contact_ms)) as hd_contact_ms)
from contact_ms
union all by name
select repeat('0', 32) as hk_customer, repeat('0', 32) as hd_contact_ms,
    timestamp '1900-01-01' as last_updated, 'System' as dv_source
