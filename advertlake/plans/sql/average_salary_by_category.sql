-- Mean salaries per category over all snapshot rows.
WITH {star}
SELECT c.category_description, avg(f.salary_min) AS average_min_salary, avg(f.salary_max) AS average_max_salary
FROM fact f LEFT JOIN dim_category c ON c.category_key = f.category_key
GROUP BY c.category_description
