select *, md5(concat(
    subscription_id, '-', c_custkey, '-', company_code, '-', article_no, '-', seats, '-', monthly_fee
)) as hk_row
from subscription_extract
