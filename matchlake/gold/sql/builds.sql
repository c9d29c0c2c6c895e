SELECT win,
       list_sort(list_distinct([code FOR code IN [item0, item1, item2, item3, item4, item5] IF code != 0]))
           AS items
FROM {{silver_matches}}
