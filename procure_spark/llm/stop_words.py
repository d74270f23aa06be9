"""Multilingual stop word list."""

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a about after all also an and any are as at be because been before but by can could did do
    does each for from had has have he her his how i if in into is it its may more most my no not
    of on only or other our out over she should so some such than that the their them then there
    these they this those to up was we were what when where which while who why will with would
    you your

    aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen
    einer er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind so über um und
    vom von vor war werden wie wir wird zu zum zur

    à au aux avec ce ces cette comme dans de des du elle en est et été il ils je la le les leur
    mais ne nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous

    a al como con de del el en entre es esta este fue ha la las le lo los más no o para pero por
    que se si sin sobre son su sus un una y ya

    a al anche che come con da dei del della di e è gli ha i il in la le ma nel non per più si
    sono su un una

    a ao as com como da das de do dos e é em foi mais mas na não no o os para por que se um uma

    aan als bij dat de die een en er het in is maar met naar niet om ook op te van voor zijn
    """.split())
