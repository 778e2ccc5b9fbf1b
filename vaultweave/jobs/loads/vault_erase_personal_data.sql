with due as (
    select hk_customer from customer_es
    where hk_customer <> unhex(repeat('0', 32))
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
        and is_deleted and last_updated < timestamp '2025-01-01'
),
stored as (
    select 'customer_s' as target, hk_customer, null::bigint as contact_no, last_updated, dv_source,
        hd_customer_s as hashdiff, c_name as personal_value,
        concat_ws('||',
            coalesce(c_acctbal::text, '^^'),
            '^^',
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        ) as rest
    from customer_s
    union all
    select 'contact_ms', hk_customer, contact_no, last_updated, dv_source, hd_contact_ms, contact_value,
        concat_ws('||',
            coalesce(nullif(upper(replace(trim(contact_type), 'ß', 'SS')), ''), '^^'),
            '^^',
            coalesce(upper(is_verified::text), '^^')
        )
    from contact_ms
),
judged as (select *, hk_customer in (select hk_customer from due) as is_erased from stored)
select target, lower(hex(hk_customer)) as hk_customer, contact_no, last_updated, dv_source,
    if(is_erased, md5(rest), lower(hex(hashdiff))) as hashdiff, if(is_erased, null, personal_value) as personal_value,
    is_erased
from judged
