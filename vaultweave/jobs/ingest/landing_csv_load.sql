with form as (
    select '("(?:[^"]|"")*"|[^",][^,]*|)' as field, concat_ws(',', field, field, field, field) as record
),
line as (
    select line_id, received_at, coalesce(regexp_full_match(body, record), false) as is_record,
        [regexp_extract(body, '^' || record || '$', 1), regexp_extract(body, '^' || record || '$', 2),
            regexp_extract(body, '^' || record || '$', 3), regexp_extract(body, '^' || record || '$', 4)] as raw,
        [nullif(if(text like '"%', replace(text[2:-2], '""', '"'), text), '') for text in raw] as fields
    from landing_lines, form
    where feed = 'credit' and body is distinct from 'customer_id,rating,credit_limit,remark'
),
judged as (
    select *, case
        when not is_record then 'fields'
        when not regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,18}') then 'key'
        when not regexp_full_match(fields[3], '-?[0-9]{1,16}(\.[0-9]{1,2})?') then 'amount'
    end as reject_reason
    from line
)
select line_id, reject_reason from judged where reject_reason is not null
union all by name
select line_id, md5(fields[1]::bigint::text) as hk_customer, fields[1]::bigint as c_custkey,
    received_at as last_updated, 'credit' as dv_source,
    fields[2] as rating, fields[3]::decimal(18, 2) as credit_limit, fields[4] as remark
from judged
where reject_reason is null
