-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(c_custkey::text) as hk_customer, contact_no,
        md5(concat_ws('||',
            coalesce(nullif(upper(replace(trim(contact_type), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(contact_value), 'ß', 'SS')), ''), '^^'),
            coalesce(upper(is_verified::text), '^^'),
            modified_at::text
        )) as hd_contact_ms,
        extract_date + time '06:00' as last_updated, 'contacts' as dv_source, contact_type, contact_value, is_verified,
        false as is_deleted, modified_at, extract_date, dense_rank() over (order by extract_date) as step
    from contact_extract
),
satellite as (
    select * replace (lower(hex(hk_customer)) as hk_customer, lower(hex(hd_contact_ms)) as hd_contact_ms),
        null::timestamp as modified_at, null::date as extract_date, 0::bigint as step
    from contact_ms
    union all (
        with newest as (
            select * from satellite
            qualify row_number() over (
                partition by hk_customer, contact_no order by last_updated desc, extract_date desc nulls last
            ) = 1
        ),
        batch as (select * from staged where step = (select max(step) + 1 from satellite)),
        run as (select distinct extract_date, step from batch)
        select satellite.* replace (run.step as step) from satellite, run
        union all
        select batch.*
        from batch left join newest using (hk_customer, contact_no)
        where newest.last_updated is null or (
            batch.last_updated > newest.last_updated
            and (newest.is_deleted or batch.hd_contact_ms <> newest.hd_contact_ms)
        )
        union all
        select hk_customer, contact_no, hd_contact_ms, run.extract_date + time '06:00', dv_source,
            contact_type, contact_value, is_verified, true, modified_at, run.extract_date, run.step
        from newest anti join batch using (hk_customer, contact_no), run
        where is_deleted is not true
    )
)
select * exclude (step, extract_date) from satellite where step = (select max(step) from satellite)
