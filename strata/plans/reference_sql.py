"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL states exactly.

Each text reads the tables as views named after them and returns the same
rows as the Spark job of the same name; the tests run both and compare.
"""

# Raw landing profile: rows, distinct ids, NULL-or-missing signup dates and
# flags, and plain-number amounts that are zero or negative.
BRONZE_RAW_PROFILE_SQL = r"""
select
  count(*) as total_rows,
  count(distinct transaction_id) as distinct_transactions,
  count(*) filter (where signup_date is null or signup_date = 'NULL') as null_signup_dates,
  count(*) filter (where is_returned is null or is_returned = 'NULL') as null_is_returned,
  count(*) filter (
    where regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      and try_cast(amount as double) <= 0
  ) as non_positive_amounts
from raw_transactions
"""

# Transaction ids seen more than once, with distinct versions and files.
DUPLICATE_TRANSACTION_REPORT_SQL = r"""
select
  transaction_id,
  count(*) as rows,
  count(distinct row(customer_id, signup_date, purchase_date, amount, item_category, is_returned)) as distinct_versions,
  count(distinct source_file) as files,
  count(distinct row(customer_id, signup_date, purchase_date, amount, item_category, is_returned)) = 1 as exact_copies_only
from raw_transactions
where transaction_id is not null
group by transaction_id
having count(*) >= 2
"""

# Per order: line count, gross and net value, distinct parts and customer attributes.
ORDER_LINES_WIDE_GRAIN_SQL = r"""
select
  o.o_orderkey, o.o_custkey, o.o_orderdate,
  coalesce(l.lines, 0) as lines, l.gross, l.net, coalesce(l.parts, 0) as parts,
  c.c_mktsegment, c.c_nationkey
from orders o
left join (
  select l_orderkey, count(*) as lines, sum(l_extendedprice) as gross,
         sum(l_extendedprice * (1 - l_discount)) as net, count(distinct l_partkey) as parts
  from lineitem group by l_orderkey
) l on l.l_orderkey = o.o_orderkey
left join customer c on c.c_custkey = o.o_custkey
"""

# Lineitem rows whose order or part key matches nothing.
LINEITEM_ORPHAN_CHECK_SQL = r"""
select 'lineitem_has_order' as check_name, count(*) = 0 as passed, count(*) as violations
from lineitem where l_orderkey is not null and l_orderkey not in (select o_orderkey from orders)
union all
select 'lineitem_has_part', count(*) = 0, count(*)
from lineitem where l_partkey is not null and l_partkey not in (select p_partkey from part)
"""

# Latest row per user in the events change log; event type 'error' deletes the key.
EVENTS_CHANGE_APPLY_SQL = r"""
select user_id, event_id, ts, event_type, value, props
from (
  select *, row_number() over (
    partition by user_id
    order by event_id desc, ts desc nulls last, value desc nulls last, props desc nulls last, event_type desc nulls last
  ) as rn
  from events where user_id is not null
)
where rn = 1 and event_type is distinct from 'error'
"""

# Category dimension: the reference rows plus the unknown member -99.
CATEGORY_DIMENSION_SQL = r"""
select category_code, category_name, department, is_active, launched_on from categories
union all
select -99, 'n/a', 'n/a', false, null
"""
