with staged as (
    select distinct md5(c_custkey::text) as hk_customer,
        md5(concat_ws('||',
            coalesce(nullif(trim(c_name), ''), '^^'),
            coalesce(nullif(trim(c_segment), ''), '^^')
        )) as hd_customer_name_s,
        extract_date + time '06:00' as last_updated, 'crm' as dv_source, c_name, c_segment
    from customer_extract
)
select * from staged
qualify hd_customer_name_s is distinct from
    lag(hd_customer_name_s) over (partition by hk_customer order by last_updated)
