with staged as (
    select coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer, subscription_id,
        modified_at as last_updated, 'billing' as dv_source, company_code, article_no, seats, monthly_fee
    from subscription_extract
    where extract_date = (select max(extract_date) from subscription_extract)
    union
    select repeat('0', 32), null, timestamp '1900-01-01', 'System', null, null, null, null
)
select hk_customer, subscription_id,
    md5(concat_ws('||',
        coalesce(nullif(upper(replace(trim(article_no), 'ß', 'SS')), ''), '^^'),
        coalesce(nullif(upper(replace(trim(company_code), 'ß', 'SS')), ''), '^^'),
        coalesce(monthly_fee::text, '^^'),
        coalesce(seats::text, '^^')
    )) as hd_subscription_ms,
    * exclude (hk_customer, subscription_id), false as is_deleted
from staged
