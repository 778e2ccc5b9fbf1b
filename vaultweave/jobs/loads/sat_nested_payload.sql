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
),
staged as (
    select md5(c_custkey::text) as hk_customer, received_at as last_updated,
        case when json_type(record, '$.address.city') = 'VARCHAR' then record ->> '$.address.city' end as city,
        case when json_type(record, '$.address.zip') = 'VARCHAR' then record ->> '$.address.zip' end as zip
    from parsed
    where c_custkey is not null
    qualify row_number() over (partition by c_custkey, received_at order by line_id desc) = 1
),
compared as (
    select *, struct_pack(
        city := nullif(upper(replace(trim(city), 'ß', 'SS')), ''),
        zip := nullif(upper(replace(trim(zip), 'ß', 'SS')), '')
    ) as address
    from staged
)
select hk_customer,
    md5('{' || concat_ws(',', '"city":' || to_json(address.city), '"zip":' || to_json(address.zip)) || '}')
        as hd_address_s,
    last_updated, 'webshop' as dv_source, city, zip
from compared
qualify address is distinct from lag(address) over (partition by hk_customer order by last_updated)
