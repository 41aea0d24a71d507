SELECT
    this.* REPLACE (
        prior.category_monthly_revenue AS category_prev_month_revenue,
        if(prior.category IS NULL, NULL, this.category_mom_revenue_growth_pct) AS category_mom_revenue_growth_pct
    )
FROM category_month_growth AS this
LEFT JOIN category_month_growth AS prior
    ON this.category = prior.category
    AND make_date(this.order_year, this.order_month, 1) - INTERVAL 1 MONTH
        = make_date(prior.order_year, prior.order_month, 1)
