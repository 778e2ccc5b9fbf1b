with staged as (
    select distinct md5(c_custkey::text) as hk_customer,
        md5(concat_ws('||',
            coalesce(nullif(upper(replace(trim(c_comment), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        )) as hd_customer_detail_s,
        extract_date + time '06:00' as last_updated, 'crm' as dv_source, c_name, c_segment, c_comment, c_acctbal
    from customer_extract
)
select * from staged
qualify hd_customer_detail_s is distinct from
    lag(hd_customer_detail_s) over (partition by hk_customer order by last_updated)
