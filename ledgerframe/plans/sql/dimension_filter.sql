SELECT s.name, s.company, s.account, b.branch, b.cost_center, s.debit, s.credit
FROM signed s JOIN booked b ON b.name = s.name
WHERE b.branch IN ('North Branch', 'South Branch')
  AND b.cost_center IN (SELECT name FROM cost_center cc WHERE cc.company = s.company AND cc.cost_center_name = 'Main')
