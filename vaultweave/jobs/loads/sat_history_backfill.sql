with staged as (
    select md5(o_orderkey::text) as hk_order,
        md5(concat_ws('||',
            coalesce(o_quantity::text, '^^'),
            coalesce(nullif(upper(replace(trim(o_status), 'ß', 'SS')), ''), '^^'),
            coalesce(o_total::text, '^^')
        )) as hd_order_s,
        changed_at as last_updated, 'orders' as dv_source, o_status, o_quantity, o_total
    from order_feed
    qualify row_number() over (partition by o_orderkey, changed_at order by change_id desc) = 1
)
select * from staged
qualify hd_order_s is distinct from lag(hd_order_s) over (partition by hk_order order by last_updated)
