-- Ticket lines with their points as whole multiples of 1e-21. Whoever adds them rounds with a
-- margin of 1000 such units, so that thirds and sixths still make a tie.
-- uses: ticket_lines
SELECT *,
       1_000_000_000_000_000_000_000::HUGEINT AS units,
       ticket_points * (gross * 100)::HUGEINT AS dividend,
       nullif(ticket_total * 100, 0)::HUGEINT AS divisor,
       dividend // divisor * units + dividend % divisor * units // divisor AS fine_points
FROM ticket_lines
