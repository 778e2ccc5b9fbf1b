select distinct change_id,
    coalesce(c_custkey::text, repeat('0', 32)) as nk_customer,
    coalesce(nullif(concat(company_code, '-', article_no), '-'), repeat('0', 32)) as nk_product,
    coalesce(nullif(concat(c_custkey, '-', company_code, '-', article_no), '--'), repeat('0', 32))
        as nk_customer_product
from order_feed
