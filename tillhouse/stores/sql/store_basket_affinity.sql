WITH basket_items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS tickets, count(DISTINCT ticket) OVER () AS baskets
    FROM (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales)
    WHERE ticket IS NOT NULL AND item IS NOT NULL
)
SELECT
    a.item AS item_a,
    b.item AS item_b,
    count(*) AS pair_tickets,
    a.tickets AS a_tickets,
    b.tickets AS b_tickets,
    pair_tickets / a.baskets AS support,
    pair_tickets / a_tickets AS confidence_a_to_b,
    pair_tickets / b_tickets AS confidence_b_to_a,
    pair_tickets * a.baskets / (a_tickets * b_tickets) AS lift
FROM basket_items AS a JOIN basket_items AS b ON a.ticket = b.ticket AND a.item < b.item
GROUP BY a.item, b.item, a.tickets, b.tickets, a.baskets
HAVING pair_tickets >= 2
