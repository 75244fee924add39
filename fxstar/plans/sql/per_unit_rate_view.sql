-- Scaled to whole numbers: rate * 10^10 / nominal, rounded half away from zero.
select rate_date, char_code, nominal, value,
       case when nominal <> 0 then cast(
           sign(value) * sign(nominal)
           * ((2 * cast(abs(value) * 10000 as hugeint) * 1000000 + abs(nominal)) // (2 * abs(nominal)))
           as decimal(28, 0)) * cast(0.0000000001 as decimal(10, 10)) end as unit_rate
from ods_rates
