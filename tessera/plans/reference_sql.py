"""Reference SQL for the jobs, written for DuckDB over the same tables (each registered as a view
under its table name). The test suite runs the Spark jobs and these statements on the same small
inputs and compares the rows; they restate what each job computes in plain SQL.

Shared expressions are spelled once below and substituted into the statements.
"""

from __future__ import annotations


def _trim(s: str) -> str:
    return rf"regexp_replace({s}, '^\s+|\s+$', '', 'g')"


def _digit_runs(s: str) -> str:
    return f"regexp_extract_all({s}, '[0-9]+')"


def _midpoint(s: str) -> str:
    runs = _digit_runs(s)
    return (f"(CASE WHEN len({runs}) > 0 THEN list_reduce(list_transform({runs}, lambda x: "
            f"CAST(x AS DOUBLE)), lambda a, b: a + b) / len({runs}) * 1000 END)")


def _whole(s: str, type_: str = "BIGINT") -> str:
    t = _trim(s)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {type_}) END)"


def _decimal(s: str) -> str:
    t = _trim(s)
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _rate(s: str, type_: str = "DOUBLE") -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({s}, '[0-9]+\.[0-9]+'), '') AS {type_})"


def _city(loc: str) -> str:
    t = _trim(loc)
    return f"(CASE WHEN split_part({t}, '-', 1) <> '' THEN split_part({t}, '-', 1) END)"


HOTEL_COLUMNS = [
    "seq", "hotel", "country", "province", "city", "business_district", "star", "department",
    "rooms", "photos", "score", "reviews", "city_avg_stayed_nights", "total_orders",
    "total_nights", "stayed_orders", "stayed_nights", "direct_orders", "direct_nights",
    "direct_stayed_orders", "direct_stayed_nights", "direct_refusals", "direct_refusal_rate",
    "city_direct_orders", "city_refusal_rate", "refusal_at_most_city_avg",
]
JOB_COLUMNS = [
    "post_id", "title", "company", "location", "salary", "education", "experience", "benefits",
    "company_size", "industry", "description", "crawled_at",
]
_HOTEL_MISSING = " + ".join(
    f"(CASE WHEN {c} IS NULL OR {c} = 'NULL' THEN 1 ELSE 0 END)" for c in HOTEL_COLUMNS)
_JOB_MISSING = " + ".join(
    f"(CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) = '' THEN 1 ELSE 0 END)" for c in JOB_COLUMNS)
_CLEAN_HOTELS = (
    f"(SELECT * FROM hotel_stats WHERE ({_HOTEL_MISSING}) <= 3 "
    "AND star IS NOT NULL AND star <> 'NULL' AND reviews IS NOT NULL AND reviews <> 'NULL' "
    "AND score IS NOT NULL AND score <> 'NULL')")
_NO_REQUIREMENT = "'学历不限'"  # the education group meaning "no requirement"

# ----------------------------------------------------------------------------- job postings

TOP_EDUCATION = f"""
SELECT COALESCE(education, {_NO_REQUIREMENT}) AS education, COUNT(*) AS count
FROM job_posts GROUP BY 1 ORDER BY count DESC, education ASC LIMIT 3
"""

SALARY_BY_EDUCATION = f"""
WITH m AS (SELECT COALESCE(education, {_NO_REQUIREMENT}) AS education,
                  {_midpoint('salary')} AS mid FROM job_posts),
     g AS (SELECT AVG(mid) AS mean FROM m)
SELECT education,
       CAST(trunc(CAST(AVG(COALESCE(mid, (SELECT mean FROM g))) AS DECIMAL(38,9)), 2) AS DOUBLE)
         AS avg_salary
FROM m GROUP BY education
"""

POSTING_SALARY_MIDPOINT = f"""
SELECT post_id, crawled_at, salary,
       list_transform({_digit_runs('salary')}, lambda x: TRY_CAST(x AS BIGINT)) AS numbers,
       {_midpoint('salary')} AS midpoint
FROM job_posts
"""

GLOBAL_SALARY_MEAN = f"""
SELECT AVG(m) AS mean_salary, COUNT(m) AS with_salary,
       CAST(SUM(CASE WHEN m IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS without_salary
FROM (SELECT {_midpoint('salary')} AS m FROM job_posts)
"""

_DEDUPE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in JOB_COLUMNS[1:-1])
DEDUPE_JOB_POSTS = f"""
SELECT {", ".join(JOB_COLUMNS)}, crawls FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY post_id) AS crawls,
         ROW_NUMBER() OVER (PARTITION BY post_id ORDER BY crawled_at DESC, {_DEDUPE_ORDER}) AS rn
  FROM job_posts) WHERE rn = 1
"""

SALARY_BY_CITY_EDUCATION = f"""
SELECT city, education, COUNT(*) AS postings, COUNT(mid) AS with_salary, AVG(mid) AS avg_salary
FROM (SELECT CASE WHEN {_trim('location')} <> '' THEN split_part({_trim('location')}, '-', 1) END
               AS city,
             COALESCE({_trim('education')}, {_NO_REQUIREMENT}) AS education,
             {_midpoint('salary')} AS mid
      FROM job_posts)
WHERE city IS NOT NULL GROUP BY city, education
"""

TOP_COMPANIES_PER_CITY = f"""
SELECT city, CAST(rank AS INTEGER) AS rank, company, postings FROM (
  SELECT city, company, postings,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY postings DESC, company ASC) AS rank
  FROM (SELECT {_city('location')} AS city, company, COUNT(DISTINCT post_id) AS postings
        FROM job_posts WHERE {_city('location')} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

BENEFIT_COUNTS = r"""
WITH rows AS (SELECT row_number() OVER () AS rid, post_id, benefits FROM job_posts),
     items AS (SELECT DISTINCT rid, post_id, item AS benefit
               FROM rows, unnest(regexp_split_to_array(benefits, '[,，\s]+')) AS t(item)
               WHERE item <> '')
SELECT benefit, COUNT(DISTINCT post_id) AS postings, COUNT(*) AS rows FROM items GROUP BY benefit
"""

_FAILED_CHECKS = (
    f"list_filter([CASE WHEN ({_JOB_MISSING}) > 3 THEN 'sparse' END, "
    "CASE WHEN location IS NULL OR education IS NULL OR benefits IS NULL "
    "THEN 'missing_required' END, "
    f"CASE WHEN location IS NOT NULL AND {_trim('location')} = '' THEN 'blank_location' END, "
    "CASE WHEN salary IS NULL OR NOT regexp_matches(salary, '[0-9]') THEN 'no_salary_number' END"
    "], lambda x: x IS NOT NULL)")
VALIDATE_JOB_POSTS = f"""
SELECT post_id, crawled_at, failed FROM (SELECT post_id, crawled_at, {_FAILED_CHECKS} AS failed
FROM job_posts) WHERE len(failed) > 0
"""

CLEAN_JOB_POSTS = f"""
SELECT 'sparse' AS rule, COUNT(*) AS rows_in,
       CAST(SUM(CASE WHEN ({_JOB_MISSING}) <= 3 THEN 1 ELSE 0 END) AS BIGINT) AS rows_out,
       CAST(SUM(CASE WHEN ({_JOB_MISSING}) > 3 THEN 1 ELSE 0 END) AS BIGINT) AS removed
FROM job_posts
UNION ALL
SELECT 'required', COUNT(*),
       CAST(SUM(CASE WHEN location IS NOT NULL AND education IS NOT NULL AND benefits IS NOT NULL
                THEN 1 ELSE 0 END) AS BIGINT),
       CAST(SUM(CASE WHEN location IS NULL OR education IS NULL OR benefits IS NULL
                THEN 1 ELSE 0 END) AS BIGINT)
FROM job_posts
"""

_LATEST_BY_SALARY = """
(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY post_id
   ORDER BY crawled_at DESC, salary ASC NULLS LAST, title, company, location, education,
            experience, benefits, company_size, industry, description) AS rn
 FROM job_posts) WHERE rn = 1)
"""
COMPANY_SALARY_RANKING = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_salary DESC, company ASC) AS INTEGER) AS rank,
       company, postings, avg_salary
FROM (SELECT company, COUNT(*) AS postings, AVG(mid) AS avg_salary
      FROM (SELECT company, {_midpoint('salary')} AS mid FROM {_LATEST_BY_SALARY})
      WHERE mid IS NOT NULL GROUP BY company HAVING COUNT(*) >= 20)
ORDER BY avg_salary DESC, company ASC LIMIT 10
"""

IMPUTE_POSTING_SALARIES = f"""
WITH m AS (SELECT post_id, crawled_at, COALESCE(education, {_NO_REQUIREMENT}) AS education_group,
                  {_midpoint('salary')} AS mid FROM job_posts)
SELECT post_id, crawled_at, education_group,
       COALESCE(mid, (SELECT AVG(mid) FROM m)) AS salary_value, mid IS NULL AS imputed
FROM m
"""

_LEVELS = [("经验不限", "exp_any"), ("无经验", "exp_none"), ("1年以下", "exp_lt1"),
           ("1-3年", "exp_1_3"), ("3-5年", "exp_3_5"), ("5-10年", "exp_5_10"),
           ("10年以上", "exp_gt10")]
_LEVEL_CASE = ("CASE " + " ".join(f"WHEN {_trim('experience')} = '{t}' THEN '{n}'" for t, n in _LEVELS)
               + " ELSE 'exp_other' END")
EDUCATION_EXPERIENCE_MATRIX = f"""
WITH d AS (SELECT DISTINCT COALESCE({_trim('education')}, {_NO_REQUIREMENT}) AS education,
                  {_LEVEL_CASE} AS level, post_id FROM job_posts)
SELECT education,
       {", ".join(f"COUNT(DISTINCT CASE WHEN level = '{n}' THEN post_id END) AS {n}"
                  for n in [n for _, n in _LEVELS] + ["exp_other"])},
       COUNT(DISTINCT post_id) AS total
FROM d GROUP BY education
"""

# ----------------------------------------------------------------------------- hotel statistics

_ROOMS_PRESENT = "rooms IS NOT NULL AND rooms <> 'NULL'"
CITY_CAPACITY = f"""
SELECT province, city, COUNT(*) AS hotel_num, CAST(SUM({_whole('rooms')}) AS BIGINT) AS room_num
FROM {_CLEAN_HOTELS} WHERE {_ROOMS_PRESENT} GROUP BY province, city
ORDER BY room_num DESC NULLS LAST, province ASC, city ASC LIMIT 10
"""

CITY_CAPACITY_DISTINCT = f"""
SELECT province, city, COUNT(DISTINCT hotel) AS hotel_num,
       CAST(SUM({_whole('rooms')}) AS BIGINT) AS room_num
FROM {_CLEAN_HOTELS} WHERE {_ROOMS_PRESENT} GROUP BY province, city
ORDER BY room_num DESC NULLS LAST, province ASC, city ASC LIMIT 10
"""

BOTTOM_CITIES_BY_ROOMS = f"""
SELECT province, city, COUNT(*) AS hotel_num, CAST(SUM({_whole('rooms')}) AS BIGINT) AS room_num
FROM {_CLEAN_HOTELS} WHERE {_ROOMS_PRESENT} GROUP BY province, city
ORDER BY room_num ASC NULLS FIRST, province ASC, city ASC LIMIT 10
"""

PROVINCE_REFUSAL = f"""
SELECT province, CAST(trunc(SUM(rate), 6) AS DOUBLE) AS norate
FROM (SELECT DISTINCT province, city, {_rate('city_refusal_rate', 'DECIMAL(38,18)')} AS rate
      FROM {_CLEAN_HOTELS})
GROUP BY province ORDER BY norate ASC NULLS FIRST, province ASC LIMIT 10
"""

PROVINCE_REFUSAL_FIRST = f"""
SELECT province, CAST(trunc(SUM({_rate('first_rate', 'DECIMAL(38,18)')}), 6) AS DOUBLE) AS norate
FROM (SELECT province, city,
             arg_min_null(city_refusal_rate, ({_whole('seq')} IS NULL, {_whole('seq')}, seq)) AS first_rate
      FROM {_CLEAN_HOTELS} GROUP BY province, city)
GROUP BY province ORDER BY norate ASC NULLS FIRST, province ASC LIMIT 10
"""

_INT_COLS = ["rooms", "photos", "reviews"]
_COUNT_COLS = ["city_avg_stayed_nights", "total_orders", "total_nights", "stayed_orders",
               "stayed_nights", "direct_orders", "direct_nights", "direct_stayed_orders",
               "direct_stayed_nights", "direct_refusals", "city_direct_orders"]
_TEXT_COLS = ["hotel", "country", "province", "city", "business_district", "star", "department"]


def _typed(c: str) -> str:
    if c == "seq":
        return f"{_whole('seq')} AS seq"
    if c in _TEXT_COLS:
        return f"(CASE WHEN {c} <> 'NULL' THEN {c} END) AS {c}"
    if c in _INT_COLS:
        return f"{_whole(c, 'INTEGER')} AS {c}"
    if c in _COUNT_COLS:
        return f"{_whole(c)} AS {c}"
    if c == "score":
        return f"{_decimal('score')} AS score"
    if c in ("direct_refusal_rate", "city_refusal_rate"):
        return f"{_rate(c)} AS {c}"
    return (f"(CASE WHEN {c} = '是' THEN TRUE WHEN {c} = '否' THEN FALSE END) AS {c}")


TYPED_HOTEL_STATS = f"SELECT {', '.join(_typed(c) for c in HOTEL_COLUMNS)} FROM hotel_stats"

ANNOTATE_CITY_TOTALS = f"""
WITH r AS (SELECT seq, province, city, hotel, rooms FROM hotel_stats WHERE {_ROOMS_PRESENT}),
     t AS (SELECT province, city, COUNT(hotel) AS city_rows,
                  CAST(SUM({_whole('rooms')}) AS BIGINT) AS city_rooms,
                  COUNT(DISTINCT hotel) AS city_hotels
           FROM r GROUP BY province, city)
SELECT r.seq, r.province, r.city, r.hotel, r.rooms, t.city_rows, t.city_rooms, t.city_hotels
FROM r JOIN t ON r.province IS NOT DISTINCT FROM t.province AND r.city IS NOT DISTINCT FROM t.city
"""

HOTEL_LISTING_SORTED = f"""
SELECT ROW_NUMBER() OVER (ORDER BY province ASC NULLS FIRST, city ASC NULLS FIRST,
         hotel ASC NULLS FIRST, rooms ASC NULLS FIRST, {_whole('seq')} ASC NULLS LAST,
         seq ASC NULLS FIRST) AS position,
       seq, province, city, hotel, rooms
FROM hotel_stats
"""


def _percent(s: str) -> str:
    t = rf"regexp_replace(regexp_replace({s}, '\s', '', 'g'), '%$', '')"
    return (rf"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


REFUSAL_FLAG_AUDIT = f"""
SELECT seq, hotel_rate, city_rate, flag, status FROM (
  SELECT seq, hotel_rate, city_rate, flag,
         CASE WHEN hotel_rate IS NULL OR city_rate IS NULL OR flag IS NULL THEN 'unparsable'
              WHEN flag <> (hotel_rate <= city_rate) THEN 'mismatch' END AS status
  FROM (SELECT seq, {_percent('direct_refusal_rate')} AS hotel_rate,
               {_percent('city_refusal_rate')} AS city_rate,
               CASE WHEN refusal_at_most_city_avg = '是' THEN TRUE
                    WHEN refusal_at_most_city_avg = '否' THEN FALSE END AS flag
        FROM (SELECT DISTINCT ON (seq) * FROM hotel_stats)))
WHERE status IS NOT NULL
"""

_RULES = [("stayed_orders_le_total", "stayed_orders", "total_orders"),
          ("stayed_nights_le_total", "stayed_nights", "total_nights"),
          ("direct_orders_le_total", "direct_orders", "total_orders"),
          ("direct_stayed_le_direct", "direct_stayed_orders", "direct_orders"),
          ("refusals_le_direct", "direct_refusals", "direct_orders")]
_BROKEN = ("list_filter([" + ", ".join(
    f"CASE WHEN {_whole(a)} > {_whole(b)} THEN '{n}' END" for n, a, b in _RULES)
    + f", CASE WHEN {_whole('rooms')} < 0 THEN 'nonnegative_rooms' END], lambda x: x IS NOT NULL)")
QUARANTINE_INCONSISTENT_HOTELS = f"""
SELECT seq, broken FROM (SELECT seq, {_BROKEN} AS broken FROM (SELECT DISTINCT ON (seq) * FROM hotel_stats))
WHERE len(broken) > 0
"""

PROVINCE_ROOM_SHARE = f"""
WITH c AS (SELECT province, city, CAST(SUM(r) AS BIGINT) AS city_rooms
           FROM (SELECT province, city, {_whole('rooms')} AS r
                 FROM (SELECT DISTINCT ON (seq) * FROM hotel_stats)) WHERE r >= 0
           GROUP BY province, city)
SELECT province, city, city_rooms, province_rooms,
       CASE WHEN province_rooms <> 0 THEN city_rooms / province_rooms END AS share,
       CAST(rank_in_province AS INTEGER) AS rank_in_province
FROM (SELECT *, CAST(SUM(city_rooms) OVER (PARTITION BY province) AS BIGINT) AS province_rooms,
             ROW_NUMBER() OVER (PARTITION BY province ORDER BY city_rooms DESC, city ASC)
               AS rank_in_province
      FROM c)
"""

DUPLICATE_HOTEL_ROWS = f"""
SELECT seq, hotel, province, city, COUNT(*) AS copies FROM hotel_stats
GROUP BY {", ".join(HOTEL_COLUMNS)} HAVING COUNT(*) > 1
"""

CITY_RATE_CONFLICTS = f"""
SELECT province, city, COUNT(*) AS rows,
       COUNT(DISTINCT rate) + MAX(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS rates,
       MIN(rate) AS min_rate, MAX(rate) AS max_rate
FROM (SELECT province, city, {_rate('city_refusal_rate')} AS rate FROM hotel_stats)
GROUP BY province, city
HAVING COUNT(DISTINCT rate) + MAX(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) > 1
"""

HOTEL_STAR_SCORE_REPORT = f"""
SELECT star, COUNT(*) AS rows, AVG(score) AS mean_score,
       CASE WHEN SUM(CASE WHEN score IS NOT NULL AND reviews IS NOT NULL THEN reviews END) <> 0
            THEN SUM(CASE WHEN score IS NOT NULL AND reviews IS NOT NULL THEN score * reviews END)
                 / SUM(CASE WHEN score IS NOT NULL AND reviews IS NOT NULL THEN reviews END)
       END AS weighted_score,
       CAST(COALESCE(SUM(CASE WHEN score IS NOT NULL AND reviews IS NOT NULL THEN reviews END), 0)
            AS BIGINT) AS reviews_total
FROM (SELECT star, {_decimal('score')} AS score, {_whole('reviews')} AS reviews
      FROM {_CLEAN_HOTELS})
GROUP BY star
"""

PUBLISH_CLEAN_HOTELS_TABLE = f"SELECT * FROM {_CLEAN_HOTELS}"

# ----------------------------------------------------------------------------- hotel lines

_LINE = "regexp_replace(line, '\r$', '')"
_PLAIN_FIELDS = (f"(CASE WHEN regexp_replace({_LINE}, ',+$', '') = '' THEN []::VARCHAR[] "
                 f"ELSE string_split(regexp_replace({_LINE}, ',+$', ''), ',') END)")
DROP_SPARSE_HOTEL_LINES = f"""
SELECT file_name, line_no, array_to_string(fields, ',') AS line
FROM (SELECT file_name, line_no, {_PLAIN_FIELDS} AS fields FROM hotel_lines)
WHERE len(list_filter(fields, lambda x: x = '' OR x = 'NULL')) <= 3
"""

_HEADER = ("SEQ,酒店,国家,省份,城市,商圈,星级,业务部门,房间数,图片数,评分,评论数,城市平均实住间夜,"
           "酒店总订单,酒店总间夜,酒店实住订单,酒店实住间夜,酒店直销订单,酒店直销间夜,酒店直销实住订单,"
           "酒店直销实住间夜,酒店直销拒单,酒店直销拒单率,城市直销订单,城市直销拒单率,"
           "拒单率是否小于等于直销城市均值")
_FIELD_COUNT = ("(length(regexp_replace(regexp_replace(l, '\"([^\"]|\"\")*(\"|$)', '', 'g'), "
                "'[^,]', '', 'g')) + 1)")
HOTEL_HEADER_CHECK = f"""
SELECT file_name,
       COALESCE(bool_or(CASE WHEN line_no = 1 THEN l = '{_HEADER}' END), FALSE) AS header_ok,
       COUNT(*) FILTER (WHERE line_no > 1) AS data_lines,
       COUNT(*) FILTER (WHERE line_no > 1 AND l = '') AS empty_lines,
       COUNT(*) FILTER (WHERE line_no > 1 AND l <> '' AND {_FIELD_COUNT} < 26) AS short_lines,
       COUNT(*) FILTER (WHERE line_no > 1 AND l <> '' AND {_FIELD_COUNT} > 26) AS long_lines
FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l FROM hotel_lines)
GROUP BY file_name
"""

_NORMALIZED = (f"replace(replace(lower({_trim('english')}), 'the ', ''), ' ', '_')")
HOTEL_COLUMN_NAMES = f"""
SELECT source_name, column_name, COUNT(*) OVER (PARTITION BY column_name) > 1 AS collides
FROM (SELECT source_name, {_NORMALIZED} AS column_name FROM name_glossary)
"""

# ----------------------------------------------------------------------------- cells

_LATEST = """
SELECT row_key, family, qualifier, MAX(version) AS version, arg_max_null(value, version) AS value
FROM {src} GROUP BY row_key, family, qualifier
"""
LATEST_CELLS = """
SELECT row_key, family, qualifier, MAX(version) AS version, arg_max_null(value, version) AS value,
       COUNT(*) AS versions, MIN(version) AS first_version
FROM cell_versions GROUP BY row_key, family, qualifier
"""

PUT_CELLS = """
WITH p AS (SELECT row_key, family, qualifier, version, arg_max_null(value, mutation_id) AS value
           FROM cell_mutations WHERE kind = 'put' AND version IS NOT NULL
           GROUP BY row_key, family, qualifier, version)
SELECT c.* FROM cell_versions c ANTI JOIN p USING (row_key, family, qualifier, version)
UNION ALL SELECT row_key, family, qualifier, version, value FROM p
"""

GET_CELLS = f"""
WITH c AS ({_LATEST.format(src='cell_versions')})
SELECT l.lookup_id, c.row_key, c.family, c.qualifier, c.version, c.value
FROM cell_lookups l JOIN c ON c.row_key = l.row_key
 AND (l.family IS NULL OR (c.family = l.family AND (l.qualifier IS NULL OR c.qualifier = l.qualifier)))
"""

SCAN_CELLS = _LATEST.format(
    src="(SELECT * FROM cell_versions WHERE row_key >= '1000' AND row_key < '2500')")

FILTER_ROWS_BY_CELL = f"""
WITH c AS ({_LATEST.format(src='cell_versions')})
SELECT * FROM c WHERE row_key NOT IN (
  SELECT row_key FROM c WHERE family = 'info' AND qualifier = 'level' AND value <> 'gold')
"""

DELETE_CELLS = """
SELECT c.* FROM cell_versions c ANTI JOIN
  (SELECT DISTINCT row_key, family, qualifier FROM cell_mutations WHERE kind = 'delete_column') d
  USING (row_key, family, qualifier)
"""

DELETE_LATEST_CELLS = """
WITH k AS (SELECT row_key, family, qualifier, COUNT(*) AS k FROM cell_mutations
           WHERE kind = 'delete_latest' GROUP BY row_key, family, qualifier),
     r AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY c.row_key, c.family, c.qualifier
                                          ORDER BY c.version DESC) AS rn
           FROM cell_versions c)
SELECT r.row_key, r.family, r.qualifier, r.version, r.value
FROM r LEFT JOIN k USING (row_key, family, qualifier) WHERE r.rn > COALESCE(k.k, 0)
"""

_WIDE = [("info", "name"), ("info", "age"), ("info", "sex"), ("info", "email"), ("info", "city"),
         ("info", "level"), ("contact", "phone"), ("contact", "address"), ("contact", "wechat")]
CELL_ROWS_WIDE = f"""
WITH c AS ({_LATEST.format(src='cell_versions')})
SELECT row_key,
       {", ".join(f"MAX(CASE WHEN family = '{f}' AND qualifier = '{q}' THEN value END) AS {f}_{q}"
                  for f, q in _WIDE)},
       COUNT(*) AS cells
FROM c GROUP BY row_key
"""

CELL_MUTATION_LATENESS = """
SELECT CAST(arrived_at AS DATE) AS arrival_date, COUNT(*) AS puts,
       COUNT(*) FILTER (WHERE lag_ms > 3600000) AS late, MAX(lag_ms) AS max_lag_ms
FROM (SELECT arrived_at, (epoch_us(arrived_at) // 1000) - version AS lag_ms FROM cell_mutations
      WHERE kind = 'put' AND version IS NOT NULL)
GROUP BY 1
"""

HOT_ROW_KEYS = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY versions DESC, row_key ASC) AS INTEGER) AS rank,
       row_key, versions, cells, versions / (SELECT COUNT(*) FROM cell_versions) AS share
FROM (SELECT row_key, COUNT(*) AS versions, COUNT(DISTINCT (family, qualifier)) AS cells
      FROM cell_versions GROUP BY row_key)
ORDER BY versions DESC, row_key ASC LIMIT 10
"""

# ----------------------------------------------------------------------------- persons

READ_PERSON_TABLE = "SELECT pid, pname, sex, email, created_at FROM persons"

DELETE_PERSON_ROWS = """
SELECT p.* FROM persons p ANTI JOIN
  (SELECT pid FROM person_changes WHERE op = 'delete' AND pid IS NOT NULL) d USING (pid)
"""

INSERT_PERSON_ROWS = """
SELECT pid, pname, sex, email, created_at FROM persons
UNION ALL
SELECT (SELECT MAX(pid) FROM persons) + ROW_NUMBER() OVER (ORDER BY batch_no, change_id),
       pname, sex, email, changed_at
FROM (SELECT DISTINCT ON (change_id) * FROM person_changes WHERE op = 'insert')
"""

UPDATE_PERSON_ROWS = """
WITH u AS (SELECT DISTINCT ON (change_id) * FROM person_changes WHERE op = 'update'),
     a AS (SELECT pid,
        arg_max({'v': pname}, (batch_no, change_id)) FILTER (WHERE list_contains(set_columns, 'pname')) AS n,
        arg_max({'v': sex}, (batch_no, change_id)) FILTER (WHERE list_contains(set_columns, 'sex')) AS s,
        arg_max({'v': email}, (batch_no, change_id)) FILTER (WHERE list_contains(set_columns, 'email')) AS e
      FROM u GROUP BY pid)
SELECT p.pid,
       CASE WHEN a.n IS NOT NULL THEN a.n.v ELSE p.pname END AS pname,
       CASE WHEN a.s IS NOT NULL THEN a.s.v ELSE p.sex END AS sex,
       CASE WHEN a.e IS NOT NULL THEN a.e.v ELSE p.email END AS email,
       p.created_at
FROM persons p LEFT JOIN a USING (pid)
"""

PERSON_CHANGE_AUDIT = """
SELECT batch_no, COUNT(*) AS deliveries, COUNT(*) - COUNT(DISTINCT change_id) AS duplicates,
       COUNT(DISTINCT change_id) FILTER (WHERE op = 'insert') AS inserts,
       COUNT(DISTINCT change_id) FILTER (WHERE op = 'update') AS updates,
       COUNT(DISTINCT change_id) FILTER (WHERE op = 'delete') AS deletes,
       COUNT(DISTINCT change_id) FILTER (WHERE op IN ('update', 'delete') AND k.pid IS NULL)
         AS dangling
FROM person_changes c LEFT JOIN (SELECT pid FROM persons) k USING (pid)
GROUP BY batch_no
"""

PERSONS_TO_CELLS = """
SELECT CAST(pid AS VARCHAR) AS row_key, 'info' AS family, c.q AS qualifier,
       epoch_us(created_at) // 1000 AS version, c.v AS value
FROM (SELECT pid, created_at,
             unnest([{'q': 'name', 'v': pname}, {'q': 'sex', 'v': sex},
                     {'q': 'email', 'v': email}]) AS c
      FROM persons)
WHERE c.v IS NOT NULL
"""

_EMAIL = f"lower({_trim('email')})"
NORMALIZE_PERSONS = rf"""
SELECT pid, sex_code, email_clean,
       list_filter([CASE WHEN sex_code IS NULL THEN 'sex_unknown' END,
                    CASE WHEN email_clean IS NULL THEN 'email_missing' END,
                    CASE WHEN email IS NOT NULL AND {_trim('email')} <> email THEN 'email_untrimmed' END,
                    CASE WHEN email_clean IS NOT NULL
                          AND NOT regexp_full_match(email_clean, '[^@\s]+@[^@\s]*\.[^@\s]*')
                         THEN 'email_invalid' END], lambda x: x IS NOT NULL) AS problems
FROM (SELECT pid, email,
             CASE WHEN {_trim('sex')} IN ('F', 'f', '女') THEN 'F'
                  WHEN {_trim('sex')} IN ('M', 'm', '男') THEN 'M' END AS sex_code,
             CASE WHEN {_EMAIL} <> '' THEN {_EMAIL} END AS email_clean
      FROM persons)
"""


HOTEL_MISSING_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE {c} = 'NULL') AS null_markers, "
    rf"COUNT(*) FILTER (WHERE regexp_replace({c}, '\s', '', 'g') = '') AS blanks, "
    f"COUNT(*) AS rows FROM hotel_stats" for c in HOTEL_COLUMNS)

POSTING_MISSING_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE CAST({c} AS VARCHAR) = '') AS empties, "
    f"COUNT(*) FILTER (WHERE CAST({c} AS VARCHAR) <> '' AND "
    rf"regexp_replace(CAST({c} AS VARCHAR), '\s', '', 'g') = '') AS blanks, "
    f"COUNT(*) AS rows FROM job_posts" for c in JOB_COLUMNS)


SALARY_BY_EXPERIENCE = f"""
SELECT level, COUNT(*) AS postings, COUNT(mid) AS with_salary,
       CAST(trunc(CAST(AVG(mid) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_salary
FROM (SELECT {_LEVEL_CASE} AS level, {_midpoint('salary')} AS mid FROM job_posts)
GROUP BY level
"""

HOTEL_ROOMS_BY_DEPARTMENT = f"""
SELECT department, star, COUNT(*) AS hotel_rows, COUNT(DISTINCT hotel) AS hotels,
       CAST(SUM({_whole('rooms')}) AS BIGINT) AS rooms
FROM {_CLEAN_HOTELS} WHERE {_ROOMS_PRESENT} GROUP BY department, star
"""


_CONTENT = [c for c in JOB_COLUMNS if c not in ("post_id", "crawled_at")]
POSTING_HISTORY = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, crawled_at
                               ORDER BY {", ".join(c + " NULLS FIRST" for c in _CONTENT)}) AS pick
  FROM job_posts),
crawls AS (
  SELECT *, row_number() OVER w AS crawl, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _CONTENT)}
  FROM ranked WHERE pick = 1 WINDOW w AS (PARTITION BY post_id ORDER BY crawled_at)),
compared AS (
  SELECT *, CASE WHEN crawl = 1 THEN [] ELSE list_filter(
    [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _CONTENT)}],
    lambda x: x IS NOT NULL) END AS changed
  FROM crawls),
starts AS (
  SELECT * FROM compared WHERE crawl = 1 OR len(changed) > 0),
sizes AS (SELECT post_id, count(*) AS n FROM compared GROUP BY post_id)
SELECT post_id, CAST(row_number() OVER w AS INTEGER) AS version, crawled_at AS valid_from,
       lead(crawled_at) OVER w AS valid_to, coalesce(lead(crawl) OVER w, n + 1) - crawl AS crawls, changed,
       {", ".join(_CONTENT)}
FROM starts JOIN sizes USING (post_id) WINDOW w AS (PARTITION BY post_id ORDER BY crawled_at)
"""

MONTHLY_SALARY_TREND = f"""
WITH mids AS (
  SELECT {_city("location")} AS city, CAST(date_trunc('month', crawled_at) AS DATE) AS month,
         {_midpoint("salary")} AS mid
  FROM job_posts),
valid AS (SELECT * FROM mids WHERE city IS NOT NULL AND mid IS NOT NULL),
calendar AS (
  SELECT city, CAST(unnest(range(min(month), max(month) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM valid GROUP BY city),
months AS (
  SELECT c.city, c.month, count(v.mid) AS postings, avg(v.mid) AS avg_salary
  FROM calendar c LEFT JOIN valid v USING (city, month) GROUP BY ALL)
SELECT city, month, postings, avg_salary,
       avg_salary / nullif((SELECT o.avg_salary FROM months o WHERE o.city = m.city
                            AND o.month = m.month - INTERVAL 1 MONTH), 0) AS growth,
       (SELECT avg(v.mid) FROM valid v WHERE v.city = m.city AND v.month <= m.month
        AND v.month >= m.month - INTERVAL 2 MONTH) AS avg_3_months
FROM months m
"""

_FUNNEL = ["total_orders", "stayed_orders", "direct_orders", "direct_refusals"]
HOTEL_ORDER_FUNNEL = f"""
WITH rows AS (
  SELECT DISTINCT seq, province, city, {", ".join(f"{_trim(c)} AS {c}" for c in _FUNNEL)} FROM hotel_stats),
valid AS (
  SELECT province, city, {", ".join(f"CAST({c} AS BIGINT) AS {c}" for c in _FUNNEL)} FROM rows
  WHERE {" AND ".join(f"regexp_full_match({c}, '[0-9]+')" for c in _FUNNEL)}),
levels AS (
  SELECT 'city' AS level, province, city, * EXCLUDE (province, city) FROM valid
  UNION ALL SELECT 'province', province, NULL, * EXCLUDE (province, city) FROM valid
  UNION ALL SELECT 'all', NULL, NULL, * EXCLUDE (province, city) FROM valid)
SELECT level, province, city, count(*) AS hotels, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _FUNNEL)},
       sum(stayed_orders) / nullif(sum(total_orders), 0), sum(direct_orders) / nullif(sum(total_orders), 0),
       sum(direct_refusals) / nullif(sum(direct_orders), 0)
FROM levels GROUP BY level, province, city
"""

SKILL_SALARY_REPORT = f"""
WITH skills AS (SELECT unnest(['Java', 'Spark', 'Hadoop', 'MySQL', 'SQL', 'Spring Boot', 'Python']) AS skill),
posts AS (
  SELECT post_id, {_midpoint("salary")} AS mid,
         lower(concat(' ', title, chr(10), description, ' ')) AS words FROM job_posts),
asked AS (
  SELECT skill, post_id, mid, regexp_matches(words, '[^a-z0-9]' || lower(skill) || '[^a-z0-9]') AS asks
  FROM skills, posts)
SELECT skill, count(DISTINCT CASE WHEN asks THEN post_id END), count(CASE WHEN asks THEN mid END),
       avg(CASE WHEN asks THEN mid END),
       avg(CASE WHEN asks THEN mid END) / nullif(avg(CASE WHEN NOT asks THEN mid END), 0)
FROM asked GROUP BY skill
"""

STANDARDIZE_SALARIES = rf"""
WITH trimmed AS (SELECT post_id, crawled_at, salary, {_trim("salary")} AS s FROM job_posts),
parts AS (
  SELECT *, regexp_extract(s, '^(?:([0-9.]+)([kK万]?)-)?([0-9.]+)([kK万])(/年|·[0-9]+薪)?$',
                           ['a', 'u', 'b', 'v', 'p']) AS m,
         regexp_full_match(s, '([0-9]+(\.[0-9]+)?[kK万]?-)?[0-9]+(\.[0-9]+)?[kK万](/年|·[0-9]+薪)?') AS ok
  FROM trimmed),
yearly AS (
  SELECT *, CASE WHEN m.p = '/年' THEN 1 ELSE coalesce(TRY_CAST(regexp_extract(m.p, '[0-9]+') AS INTEGER), 12) END AS n,
         TRY_CAST(m.b AS DECIMAL(18, 6)) * CASE WHEN m.v = '万' THEN 10000 ELSE 1000 END AS b,
         TRY_CAST(m.a AS DECIMAL(18, 6)) * CASE WHEN coalesce(nullif(m.u, ''), m.v) = '万' THEN 10000 ELSE 1000 END AS a
  FROM parts)
SELECT post_id, crawled_at, salary, CASE WHEN ok THEN CAST(n * least(coalesce(a, b), b) AS DOUBLE) END,
       CASE WHEN ok THEN CAST(n * greatest(coalesce(a, b), b) AS DOUBLE) END
FROM yearly
"""

TOP_REFUSING_HOTELS = f"""
WITH rows AS (SELECT DISTINCT seq, province, city, hotel, {_trim("direct_refusals")} AS r FROM hotel_stats),
hotels AS (
  SELECT province, city, hotel, CAST(sum(CAST(r AS BIGINT)) AS BIGINT) AS refusals FROM rows
  WHERE regexp_full_match(r, '[0-9]+') GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(refusals) OVER w AS so_far,
         sum(refusals) OVER (PARTITION BY province, city) AS total
  FROM hotels WINDOW w AS (PARTITION BY province, city ORDER BY refusals DESC, hotel))
SELECT province, city, CAST(rank AS INTEGER), hotel, refusals, so_far / total
FROM ranked WHERE total > 0 AND (so_far - refusals) / total < 0.8
"""

MERGE_PERSON_STORES = """
WITH newest AS (
  SELECT row_key, family || ':' || qualifier AS cell, arg_max(value, version) AS value
  FROM cell_versions GROUP BY ALL),
wide AS (
  SELECT row_key, max(value) FILTER (cell = 'info:name') AS n, max(value) FILTER (cell = 'info:sex') AS s,
         max(value) FILTER (cell = 'info:email') AS e, max(value) FILTER (cell = 'info:city') AS city,
         max(value) FILTER (cell = 'info:level') AS level, max(value) FILTER (cell = 'contact:phone') AS phone
  FROM newest GROUP BY row_key)
SELECT coalesce(row_key, CAST(pid AS VARCHAR)), CASE WHEN row_key IS NULL THEN 'table' WHEN pid IS NULL THEN 'cells' ELSE 'both' END,
       coalesce(pname, n), coalesce(sex, s), coalesce(email, e), city, level, phone,
       list_filter([CASE WHEN pname <> n THEN 'name' END, CASE WHEN sex <> s THEN 'sex' END,
                    CASE WHEN email <> e THEN 'email' END], lambda x: x IS NOT NULL)
FROM persons FULL JOIN wide ON row_key = CAST(pid AS VARCHAR)
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job that plain SQL states fully."""
    return {
        "top_education": TOP_EDUCATION,
        "salary_by_education": SALARY_BY_EDUCATION,
        "posting_salary_midpoint": POSTING_SALARY_MIDPOINT,
        "global_salary_mean": GLOBAL_SALARY_MEAN,
        "dedupe_job_posts": DEDUPE_JOB_POSTS,
        "salary_by_city_education": SALARY_BY_CITY_EDUCATION,
        "top_companies_per_city": TOP_COMPANIES_PER_CITY,
        "benefit_counts": BENEFIT_COUNTS,
        "validate_job_posts": VALIDATE_JOB_POSTS,
        "clean_job_posts": CLEAN_JOB_POSTS,
        "company_salary_ranking": COMPANY_SALARY_RANKING,
        "impute_posting_salaries": IMPUTE_POSTING_SALARIES,
        "education_experience_matrix": EDUCATION_EXPERIENCE_MATRIX,
        "city_capacity": CITY_CAPACITY,
        "city_capacity_distinct": CITY_CAPACITY_DISTINCT,
        "bottom_cities_by_rooms": BOTTOM_CITIES_BY_ROOMS,
        "province_refusal": PROVINCE_REFUSAL,
        "province_refusal_first": PROVINCE_REFUSAL_FIRST,
        "typed_hotel_stats": TYPED_HOTEL_STATS,
        "annotate_city_totals": ANNOTATE_CITY_TOTALS,
        "hotel_listing_sorted": HOTEL_LISTING_SORTED,
        "refusal_flag_audit": REFUSAL_FLAG_AUDIT,
        "quarantine_inconsistent_hotels": QUARANTINE_INCONSISTENT_HOTELS,
        "province_room_share": PROVINCE_ROOM_SHARE,
        "duplicate_hotel_rows": DUPLICATE_HOTEL_ROWS,
        "city_rate_conflicts": CITY_RATE_CONFLICTS,
        "hotel_star_score_report": HOTEL_STAR_SCORE_REPORT,
        "publish_clean_hotels_table": PUBLISH_CLEAN_HOTELS_TABLE,
        "drop_sparse_hotel_lines": DROP_SPARSE_HOTEL_LINES,
        "hotel_header_check": HOTEL_HEADER_CHECK,
        "hotel_column_names": HOTEL_COLUMN_NAMES,
        "latest_cells": LATEST_CELLS,
        "put_cells": PUT_CELLS,
        "get_cells": GET_CELLS,
        "scan_cells": SCAN_CELLS,
        "filter_rows_by_cell": FILTER_ROWS_BY_CELL,
        "delete_cells": DELETE_CELLS,
        "delete_latest_cells": DELETE_LATEST_CELLS,
        "cell_rows_wide": CELL_ROWS_WIDE,
        "cell_mutation_lateness": CELL_MUTATION_LATENESS,
        "hot_row_keys": HOT_ROW_KEYS,
        "read_person_table": READ_PERSON_TABLE,
        "delete_person_rows": DELETE_PERSON_ROWS,
        "insert_person_rows": INSERT_PERSON_ROWS,
        "update_person_rows": UPDATE_PERSON_ROWS,
        "person_change_audit": PERSON_CHANGE_AUDIT,
        "persons_to_cells": PERSONS_TO_CELLS,
        "normalize_persons": NORMALIZE_PERSONS,
        "hotel_missing_by_column": HOTEL_MISSING_BY_COLUMN,
        "posting_missing_by_column": POSTING_MISSING_BY_COLUMN,
        "salary_by_experience": SALARY_BY_EXPERIENCE,
        "hotel_rooms_by_department": HOTEL_ROOMS_BY_DEPARTMENT,
        "standardize_salaries": STANDARDIZE_SALARIES,
        "top_refusing_hotels": TOP_REFUSING_HOTELS,
        "merge_person_stores": MERGE_PERSON_STORES,
        "posting_history": POSTING_HISTORY,
        "monthly_salary_trend": MONTHLY_SALARY_TREND,
        "hotel_order_funnel": HOTEL_ORDER_FUNNEL,
        "skill_salary_report": SKILL_SALARY_REPORT,
    }
