select distinct change_id,
    md5(concat_ws('||',
        coalesce(changed_at::text, '^^'),
        coalesce(nullif(upper(replace(trim(o_note), 'ß', 'SS')), ''), '^^'),
        coalesce(o_quantity::text, '^^'),
        coalesce(nullif(upper(replace(trim(o_status), 'ß', 'SS')), ''), '^^'),
        coalesce(o_total::text, '^^')
    )) as hd_default,
    md5(concat_ws('||',
        coalesce(changed_at::text, '^^'),
        coalesce(nullif(trim(o_note), ''), '^^'),
        coalesce(o_quantity::text, '^^'),
        coalesce(nullif(trim(o_status), ''), '^^'),
        coalesce(o_total::text, '^^')
    )) as hd_case_sensitive
from order_feed
