-- Each document's score under the smoothed model of whole words. The empty token stands for the end of a text.
with tokens as (
    select doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) as token
    from (
        select
            doc_id,
            crc32(cast(doc_id as varchar)) % 10 = 0 as held_out,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as lowered
        from documents
    )
),
counts as (select token, count(*) as c from tokens where not held_out group by token)
select
    doc_id,
    held_out,
    count(*) as n_tokens,
    count(c) as n_known,
    (select cast(coalesce(sum(c), 0) as bigint) from counts) as train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (select coalesce(sum(c), 0) + 0.1 * (count(*) + 1) from counts))) as base_score
from tokens left join counts using (token)
group by doc_id, held_out
