with line as (
    select *, case when try(json_type(body)) = 'OBJECT' then body end as record
    from landing_lines
    where feed = 'webshop'
),
parsed as (
    select *,
        case when json_type(record, '$.customer_id') in ('BIGINT', 'UBIGINT')
            then try_cast(record ->> '$.customer_id' as bigint) end as c_custkey,
        case when regexp_full_match(record ->> '$.updated_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            then try_cast(record ->> '$.updated_at' as timestamp) end as updated_at
    from line
)
select line_id,
    case when record is null then 'syntax' when c_custkey is null then 'key' else 'time' end as reject_reason
from parsed
where c_custkey is null or updated_at is null
union all by name
select line_id, md5(c_custkey::text) as hk_customer, c_custkey, updated_at as last_updated, 'webshop' as dv_source,
    case when json_type(record, '$.email') = 'VARCHAR' then record ->> '$.email' end as email,
    case when json_type(record, '$.newsletter') = 'BOOLEAN' then (record ->> '$.newsletter') = 'true' end as newsletter,
    case when json_type(record, '$.address.city') = 'VARCHAR' then record ->> '$.address.city' end as city,
    case when json_type(record, '$.language') = 'VARCHAR' then record ->> '$.language' end as language
from parsed
where c_custkey is not null and updated_at is not null
