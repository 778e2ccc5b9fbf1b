with recursive
words as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) as w
    from documents
),
shingles as (
    select distinct doc_id, unnest([array_to_string(w[i:i + 4], ' ') for i in range(1, greatest(len(w) - 3, 2))]) as s
    from words
    where len(w) > 0
),
sizes as (select doc_id, count(s) as n_shingles from documents left join shingles using (doc_id) group by doc_id),
links as (
    select a, b
    from (
        select x.doc_id as a, y.doc_id as b, count(*) as common from shingles x join shingles y using (s) group by all
    )
    join sizes x on x.doc_id = a
    join sizes y on y.doc_id = b
    where a != b and 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reached join links on other = a
)
select
    doc_id,
    n_shingles,
    (select min(other) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where a = doc_id) as n_links
from sizes
