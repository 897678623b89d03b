"""Seventeen synthetic lines covering data quality issues, with their expected outputs."""

RAW_LINES = [
    "Country;Year;Code;Commodity;Flow;Price;Weight;Unit;Amount;Category",
    "country_name;year;code;commodity;flow;price;weight;unit;amount;category",
    "Brazil;2016;010111;Horses;Export;100;10;Items;4;01_live",
    " BRASIL ;2016;010119;Mules;export;12,5;;No Quantity;;01_live",
    "Brazil;2016;TOTAL;ALL COMMODITIES;Import;20000000;;No Quantity;;all_commodities",
    "Brazil;2015;020110;Beef;Re-Export;50;5;Kg;7,5;02_meat",
    "Brazil;2015;020120;Pork;Export;;5;Kg;2;02_meat",
    'Chile;2016;030110;"Fish; live";Import;30;3;Kg;9;03_fish',
    "Chile;2016;030120;Trout;Import;40;4;Kg;8;03_fish;extra",
    "Chile;2016;short",
    "Chile;1899;030130;Eel;Import;1;1;Kg;1;03_fish",
    "Brazil;n/a;030140;Carp;Import;1;1;Kg;1;03_fish",
    ";2016;;;;abc;NaN;;Infinity;",
    '"Brazil";"2016";"040110";"Milk";"Export";"7";"1";"Kg";"3";"04_dairy"',
    "",
    "   ",
    "Brazil;2016;010120;Asses;Export;12.5;1;Items;6;01_live",
]

CLEANED_LINES = [
    "Brazil;2016;010111;Horses;Export;100.0;10.0;Items;4.0;01_live",
    "BRASIL;2016;010119;Mules;export;12.5;-1;No Quantity;-1;01_live",
    "Brazil;2016;TOTAL;ALL COMMODITIES;Import;2.0E7;-1;No Quantity;-1;all_commodities",
    "Brazil;2015;020110;Beef;Re-Export;50.0;5.0;Kg;7.5;02_meat",
    "Brazil;2015;020120;Pork;Export;-1;5.0;Kg;2.0;02_meat",
    "Chile;2016;030110;Fish  live;Import;30.0;3.0;Kg;9.0;03_fish",
    "Chile;2016;030120;Trout;Import;40.0;4.0;Kg;8.0;03_fish",
    "Unknown;2016;Unknown;Unknown;Unknown;-1;-1;Unknown;-1;Unknown",
    "Brazil;2016;040110;Milk;Export;7.0;1.0;Kg;3.0;04_dairy",
    "Brazil;2016;010120;Asses;Export;12.5;1.0;Items;6.0;01_live",
]

EXPECTED_COUNTERS = {
    "SKIPPED_HEADER": 1,
    "PARSE_ERROR": 2,
    "BAD_YEAR": 3,
    "EMITTED": 10,
}

EXPECTED_RAW_REPORTS = {
    "count_for_country": ["Brazil_transactions\t7"],
    "count_by_year": ["1899\t1", "2015\t2", "2016\t5"],
    "count_by_category": [
        '"04_dairy"\t1',
        "01_live\t3",
        "02_meat\t2",
        "03_fish\t2",
        "all_commodities\t1",
    ],
    "count_by_flow": [
        '"Export"\t1',
        "Export\t3",
        "Import\t3",
        "Re-Export\t1",
        "export\t1",
    ],
    "avg_price_by_year": ["2015\t50.00\tcount=1", "2016\t5000031.25\tcount=4"],
    "price_extremes": [
        f"Transacao_mais_barata_BR_2016\t{RAW_LINES[3]}\tprice=12.50",
        f"Transacao_mais_cara_BR_2016\t{RAW_LINES[4]}\tprice=20000000.00",
    ],
    "avg_export_price_by_year": ["2016\t41.67 (count=3)"],
    "amount_range_by_year_country": [
        "1899,Chile\tMin: 1.0 | Max: 1.0",
        "2015,Brazil\tMin: 2.0 | Max: 7.5",
        "2016,Brazil\tMin: 4.0 | Max: 6.0",
        "2016,Chile\tMin: 8.0 | Max: 8.0",
    ],
}
