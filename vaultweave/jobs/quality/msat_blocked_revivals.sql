with contact as (
    select * from contact_ms
    qualify row_number() over (partition by hk_customer, contact_no order by last_updated desc) = 1
)
select md5(c_custkey::text) as hk_customer, c_custkey, contact.contact_no, last_updated as deleted_at,
    max(modified_at) as modified_at, min(extract_date) as first_extract, count(distinct extract_date) as extract_count
from contact_extract as source
join contact on contact.hk_customer = unhex(md5(c_custkey::text)) and contact.contact_no = source.contact_no
where is_deleted and source.modified_at <= last_updated
group by all
