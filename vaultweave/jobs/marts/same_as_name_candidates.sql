-- DuckDB's levenshtein counts bytes, so single edits are spelled out on characters.
with holder as (
    select distinct c_custkey, upper(replace(trim(c_name), 'ß', 'SS')) as name
    from customer_extract
    where extract_date = (select max(extract_date) from customer_extract) and name <> ''
),
shortened as (
    select c_custkey, name, at_position, left(name, at_position - 1) || substr(name, at_position + 1) as rest
    from holder, generate_series(1, length(name)) as positions (at_position)
),
pair as (
    select a.c_custkey as one, b.c_custkey as other, 0 as distance from holder as a join holder as b using (name)
    union all
    select a.c_custkey, b.c_custkey, 1 from shortened as a join holder as b on a.rest = b.name
    union all
    select a.c_custkey, b.c_custkey, 1
    from shortened as a join shortened as b using (at_position, rest)
    where a.name <> b.name
)
select distinct least(one, other) as left_custkey, greatest(one, other) as right_custkey, distance
from pair
where one <> other
