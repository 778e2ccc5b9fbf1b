with versions as (
    select distinct * exclude (hd_customer_s), lower(hex(hd_customer_s)) as old_hashdiff,
        md5(concat_ws('||',
            coalesce(c_acctbal::text, '^^'),
            coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        )) as new_hashdiff
    from customer_s
)
select lower(hex(hk_customer)) as hk_customer, new_hashdiff as hd_customer_s, last_updated, dv_source,
    c_name, c_segment, c_acctbal, old_hashdiff, new_hashdiff <> old_hashdiff as is_changed
from versions
