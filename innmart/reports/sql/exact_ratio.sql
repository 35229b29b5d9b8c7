-- `numerator / denominator`, rounded half away from zero to 2 places in whole numbers.
(sign(numerator) * sign(denominator)
 * ((200 * abs(numerator * 10000)::HUGEINT + abs(denominator * 10000)::HUGEINT)
    // nullif(2 * abs(denominator * 10000)::HUGEINT, 0)))::DECIMAL(26,0) * 0.01
