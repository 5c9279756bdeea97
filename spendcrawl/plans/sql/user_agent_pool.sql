-- Desktop agents of the agent file.
SELECT line_no, agent FROM (
    SELECT line_no, regexp_replace(line, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS agent FROM agent_lines
)
WHERE length(agent) >= 60 AND NOT starts_with(agent, '#')
  AND NOT regexp_matches(lower(agent), 'mobile|android|iphone|ipad')
