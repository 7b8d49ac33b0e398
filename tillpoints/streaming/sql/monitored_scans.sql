-- Till rows on calendar days with a valid time, loaded at most two days after their day.
-- uses: unpadded_pos
SELECT *, try_strptime(day || "time"[1:5], '%Y%m%d%H:%M') AS moment
FROM unpadded_pos SEMI JOIN calendar USING (day)
WHERE timed AND loaded_at::DATE - moment::DATE <= 2
