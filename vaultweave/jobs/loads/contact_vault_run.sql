with staged as (
    select distinct *, dense_rank() over (order by extract_date) as step,
        md5(concat_ws('||',
            coalesce(nullif(upper(replace(trim(contact_type), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(contact_value), 'ß', 'SS')), ''), '^^'),
            coalesce(upper(is_verified::text), '^^')
        )) as hashdiff
    from contact_extract
),
versions as (
    select *, max(step) over (partition by c_custkey, contact_no) as last_step
    from staged
    window history as (partition by c_custkey, contact_no order by step)
    qualify lag(step) over history is distinct from step - 1 or lag(hashdiff) over history <> hashdiff
)
select md5(c_custkey::text) as hk_customer, c_custkey, contact_no, contact_type, contact_value, is_verified,
    extract_date + time '06:00' as last_updated, 'contacts' as dv_source
from versions
where last_step = (select max(step) from staged)
qualify row_number() over (partition by c_custkey, contact_no order by step desc) = 1
