WITH RECURSIVE normalized AS (
    SELECT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM customer_versions
    WHERE customer_id IS NOT NULL
),
contacts AS (
    SELECT customer_id, 'mail ' || mailbox AS contact
    FROM normalized WHERE regexp_full_match(mailbox, '[^@]+@[^@]+\.[^@]+')
    UNION
    SELECT customer_id, 'phone ' || digits FROM normalized WHERE trim(digits, '0') <> ''
),
reached (customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM normalized
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached JOIN contacts AS ours ON other_id = ours.customer_id JOIN contacts AS theirs USING (contact)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
