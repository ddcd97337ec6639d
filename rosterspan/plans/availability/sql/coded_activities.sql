-- Every activity code in canonical form, with its rest flag.
WITH rest_patterns AS (
    -- LIKE patterns of the activity codes that count as rest.
    SELECT unnest(string_split_regex(
        '** %VAC% %IVD% XX %RST% %PD% %P/D% SICK 12N% _LOA SUP_ _SIK %NQ% __AS
        PB PBR OJI CADM CPR DIF DPMA DSCD FAAL FMLA FULL FURL FX HURR JURY LFLY MLOV MLOX NFL NFLY NHXX
        NMOV NOE NSIC PJRY PMOV RET SAQD SIL SUSN SUSP TERM TOFF ULOA PFTM FOSP BMTG PPLS CBPS PVPP PR PNTL',
        '\s+'
    )) AS pattern
)
SELECT *, (EXISTS (FROM rest_patterns WHERE code LIKE pattern))::INTEGER AS rest
FROM (SELECT code_id, upper(rtrim(code, ' ')) AS code FROM activity_code)
