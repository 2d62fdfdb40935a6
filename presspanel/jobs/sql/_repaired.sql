-- Value labels after attaching wave-16 labels to wave-17 media-use and device
-- variables and replacing the wave-17 scalometer labels with those of kp16_650a.
WITH v AS ({cb_variables}),
l AS ({cb_labels}),
rules AS (
    SELECT * FROM (VALUES ('kp17_4045a', 'kp16_4045a'), ('kp17_4045b', 'kp16_4045a'),
                          ('kp17_4045c', 'kp16_4045a'), ('kp17_smartphone', 'kp16_smartphone'),
                          ('kp17_tablet', 'kp16_tablet')) r(target, donor)
    UNION ALL
    SELECT name, 'kp16_650a' FROM v WHERE contains(name, 'kp17_650')
),
done AS (
    SELECT r.target, r.donor, t.wave AS target_wave FROM rules r
    JOIN v t ON t.name = r.target JOIN v d ON d.name = r.donor
)
SELECT wave, name, code, label FROM l WHERE NOT EXISTS (
    SELECT 1 FROM done WHERE done.target = l.name AND done.target_wave = l.wave)
UNION ALL
SELECT done.target_wave, done.target, l.code, l.label FROM done JOIN l ON l.name = done.donor
