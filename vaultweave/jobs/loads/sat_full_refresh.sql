with staged as (
    select md5(c_custkey::text) as hk_customer, modified_at as last_updated, 'crm' as dv_source,
        c_name, c_segment, c_acctbal
    from customer_extract
    where extract_date = (select max(extract_date) from customer_extract)
    union
    select repeat('0', 32), timestamp '1900-01-01', 'System', null, null, null
)
select hk_customer,
    md5(concat_ws('||',
        coalesce(c_acctbal::text, '^^'),
        coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
        coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
    )) as hd_customer_s,
    * exclude (hk_customer)
from staged
